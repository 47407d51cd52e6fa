"""Jobs that build the catalog of finished runs, and its reports, from the archive of run folders."""
