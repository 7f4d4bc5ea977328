"""Jobs: query functions over a data folder, warehouse builds and landing."""
