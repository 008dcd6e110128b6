"""DataFrame operators: decoding, ingest rules, mailbox walks and analytics."""
