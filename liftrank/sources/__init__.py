"""Readers and writers: meet entries, typed CSV folders, ZIP archives, the bests snapshot."""
