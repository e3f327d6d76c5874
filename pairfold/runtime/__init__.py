"""What every job needs from the cluster: a session, shared storage and concurrent actions."""
