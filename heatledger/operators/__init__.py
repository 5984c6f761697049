"""DataFrame-to-DataFrame operators: cleaning, reports and analyses."""
