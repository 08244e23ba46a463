"""Readers for the feeds: typed events, fixed-width lines, XML documents, JDBC and catalog tables."""
