"""Jobs: each function takes a session and a landing folder and returns the job's result.

Jobs that the cycle defines as writing (loads, ledger, masters, relinked sales)
write their tables into a fresh store under the cluster's shared scratch folder
and return what they wrote.
"""
