"""DataFrame -> DataFrame operators of the ack job, shared by batch and streaming."""
