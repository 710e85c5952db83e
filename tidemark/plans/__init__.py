"""Jobs composed from the operators: loads, replays and reports over whole tables."""
