"""Spark jobs that turn clinical-trial registry tables into a ranked,
drug-level safety and dosing table, with the study-level summaries, reports,
analyses, streams and models built on the way."""
