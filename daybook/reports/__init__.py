"""Reports on queues, tickets, contacts and agents, built from the sessions and events tables."""
