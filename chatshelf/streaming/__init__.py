"""Jobs that incrementally update stored tables from a stream or from manually applied batches."""
