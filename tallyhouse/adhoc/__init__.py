"""Run user-written or LLM-generated ad hoc SQL against the six stored tables."""
