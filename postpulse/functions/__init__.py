"""Column functions: text derivation and cleaning, time parsing and lexicon scoring."""
