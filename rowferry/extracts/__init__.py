"""Single steps of the migration, each over a whole table of a hospital data folder.

A recipe chains many rules. When one of its values looks wrong, the extract for a rule shows that rule's input
next to its output. Every extract takes a session and the data folder, and none writes to the target.
"""
