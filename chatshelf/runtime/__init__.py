"""Working with the cluster: sessions, scratch space, files and the spreading of work."""
