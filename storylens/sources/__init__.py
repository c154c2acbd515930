"""Readers, writers and stores: tables, landed JSON Lines, cells, snapshots."""
