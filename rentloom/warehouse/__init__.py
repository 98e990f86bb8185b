"""Warehouse tables and their loads: staging, clean store, star schema and feature store."""
