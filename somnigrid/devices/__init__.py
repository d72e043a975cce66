"""One module per device, covering its timestamp format, file format and normalized table."""
