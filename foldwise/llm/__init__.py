"""Text corpus preprocessing for language-model training, from web archives to token shards.

Every operator takes a DataFrame and returns it with result columns added. A result column overwrites an input
column of the same name, and all other columns pass through. Texts are always read in full, null texts are treated
as empty, and invalid UTF-8 bytes are treated as U+FFFD.
"""
