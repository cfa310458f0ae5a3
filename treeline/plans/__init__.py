"""Query jobs over the repository tables.

Each public function takes a SparkSession and the folder holding the tables
and returns a lazy DataFrame. Jobs that must leave tables behind write them
under a run folder in the session's shared checkpoint folder.
"""
