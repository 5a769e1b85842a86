"""The data model: API responses to raw rows, raw rows to typed staging, staging to marts."""
