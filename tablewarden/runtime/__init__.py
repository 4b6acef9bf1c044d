"""What every job needs from its cluster: a session, a file system and shared scratch space."""
