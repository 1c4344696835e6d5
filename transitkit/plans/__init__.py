"""End-to-end jobs and reports over a folder of catalogue tables.

Each public function takes a session and the folder holding the tables (and
output folders where it writes), and returns a DataFrame.
"""
