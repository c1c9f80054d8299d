"""DataFrame-to-DataFrame operators: standardize, convert, load the star, report, check."""
