"""Readers and writers for input tables, landed JSON, versioned stores, snapshots and exports."""
