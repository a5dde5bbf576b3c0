"""Jobs over a folder of raw tables, and the end-to-end batch job."""
