"""DataFrame-to-DataFrame building blocks of syncs, retention and audits."""
