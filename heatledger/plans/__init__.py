"""Jobs that read the landed tables from a root folder and run the operators."""
