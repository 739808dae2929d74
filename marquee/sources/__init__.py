"""Readers and writers: fixed-schema tables, typed requests, parsed chat updates."""
