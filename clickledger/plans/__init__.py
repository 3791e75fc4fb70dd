"""Reports defined as DataFrame transformations, with no table reads or writes."""
