"""DataFrame-to-DataFrame transformations that neither reference table names nor write outputs."""
