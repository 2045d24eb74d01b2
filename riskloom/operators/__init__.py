"""DataFrame-in, DataFrame-out building blocks of the loan-risk jobs."""
