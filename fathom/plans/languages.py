"""The programming-language vocabulary shared by the text and Q&A jobs."""

# The 15 language names, in index order (index 0 is JavaScript): a question's tag must
# equal one of them exactly, and article mentions are exact tokens of them.
LANGUAGES = [
    "JavaScript", "Java", "PHP", "Python", "C#", "C++", "Ruby", "CSS",
    "Objective-C", "Perl", "Scala", "Haskell", "MATLAB", "Clojure", "Groovy",
]

# Distance between language bands on the x axis of the Q&A clustering points.
LANGUAGE_SPREAD = 50000


def languages_sql_values() -> str:
    """``VALUES`` rows (lang_index, lang) for the SQL oracles."""
    return ", ".join(f"({i}, '{name}')" for i, name in enumerate(LANGUAGES))
