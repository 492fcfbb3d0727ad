"""The weekly report: details, rankings, recipients and the outbox."""
