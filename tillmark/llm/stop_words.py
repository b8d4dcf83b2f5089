"""Stop words, which are frequent in prose but rare in lists, tables and keyword spam."""

# The most common articles, conjunctions, prepositions and auxiliaries in each language.
_BY_LANGUAGE = {
    "en": "a an and are as at be by for from have in is it not of on or that the this to was with",
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "es": "al con de del el en es la las lo los no para por que se su un una y",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
    "pt": "a as com da das de do dos e em na no não o os para por que um uma",
}

STOP_WORDS = tuple(
    sorted({word for words in _BY_LANGUAGE.values() for word in words.split()})
)
