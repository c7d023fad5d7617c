"""Library test suite. Sample tables are read from the directory specified by TEST_DATA_DIR."""
