"""DataFrame-to-DataFrame operators. They access no storage paths other than shared scratch space."""
