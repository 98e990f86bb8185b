"""Convert raw staged text into typed, validated listings."""
