"""Input readers, output writers and intermediate tables in shared storage."""
