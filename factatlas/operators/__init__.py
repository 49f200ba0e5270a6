"""DataFrame transformations that turn raw pages into records, link graphs and postings."""
