"""Stop words: function words that are frequent in prose but rare in menus, lists and low-quality text."""

# Articles, pronouns, prepositions, conjunctions and auxiliary verbs, by language.
_BY_LANGUAGE = {
    "en": """a about after all also an and are as at be been but by can for from had has have he her his i if in into
        is it its more no not of on one or our she so than that the their them there these they this to was we were
        what when which who will with would you your""",
    "de": """aber als am an auch auf aus bei bis das dass dem den der des die durch ein eine einem einen einer er es
        für hat ich im in ist mit nach nicht noch nur oder sich sie sind über um und von vor war werden wie wir wird
        zu zum zur""",
    "fr": """à au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous on ont ou
        par pas plus pour que qui sa se ses son sont sur un une vous""",
    "es": """a al como con de del el en entre es esta este fue ha la las le lo los más no o para pero por que se sin
        sobre son su sus un una y ya""",
}
STOP_WORDS = frozenset(
    word for words in _BY_LANGUAGE.values() for word in words.split()
)
