"""End-to-end jobs: each has a DataFrame form and a run_<name>(spark, folder)
form that reads the tables from a folder."""
