"""Named queries over a folder of tables, and the end-to-end jobs that write their output."""
