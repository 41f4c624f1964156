"""Jobs over the transaction logs of interactive sessions: commits, read isolation and conflicts."""
