"""Load delimited files into typed raw tables, subject to a malformed-record threshold."""
