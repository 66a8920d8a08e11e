"""Jobs that turn crawled text into training data: search, near duplicates, filters,
archives and tokens.  Nothing else in the library imports this package."""
