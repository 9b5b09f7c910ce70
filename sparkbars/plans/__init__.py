"""Jobs: each takes a SparkSession and the folder holding the landed tables
and returns a lazy DataFrame answering one question about the bars."""
