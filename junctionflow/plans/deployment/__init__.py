"""Police deployment rankings and their audits."""
