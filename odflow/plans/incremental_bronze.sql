-- Bronze appended day by day equals one full cleaning run over all readings, as a multiset.
{clean_readings}
