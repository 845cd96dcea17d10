"""Writers: delimited files for publication and named dataset bundles."""
