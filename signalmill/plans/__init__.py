"""Named jobs over a folder of input tables, and the batch round job."""
