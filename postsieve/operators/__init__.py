"""DataFrame -> DataFrame operators over posts, records and scores."""
