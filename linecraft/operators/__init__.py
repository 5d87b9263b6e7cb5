"""DataFrame-to-DataFrame operators. They stay lazy, take column names as arguments and never
collect rows to the driver."""
