"""Dataset jobs (bronze to silver) and the analytic queries built on them."""
