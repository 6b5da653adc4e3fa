"""DataFrame operators. They return lazy DataFrames; the few that run a job while building the
plan (measuring a join side, ranking a top-n list, reading a Bloom filter row) bring only
bounded results to the driver."""
