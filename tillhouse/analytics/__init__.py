"""Star schema reports. Each accepts the location of a warehouse or of raw tables that have not been loaded yet."""
