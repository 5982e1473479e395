"""Where records come from: object listings, object text, files, staging and JDBC."""
