"""DataFrame -> DataFrame transformations; no operator collects data to the driver."""
