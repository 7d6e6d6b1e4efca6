"""Models trained on the reports to infer what the rule-based load cannot determine."""
