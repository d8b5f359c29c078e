"""Readers for the typed input tables and for raw deliveries of price files, exports, index files and feeds."""
