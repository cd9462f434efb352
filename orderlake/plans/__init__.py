"""Jobs: each reads the tables of a data folder, runs one plan, and returns
its result as a DataFrame (writing tables or topics where the job's purpose
is to change them)."""
