"""Table maintenance: physical layout, cold archiving and disaster recovery."""
