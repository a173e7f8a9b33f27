"""DataFrame-in, DataFrame-out building blocks: cleaning, statistics, splitting and evaluation."""
