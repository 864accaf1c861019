"""Fraud analytics on the stored payments: patterns, client profiles, networks and rule audits."""
