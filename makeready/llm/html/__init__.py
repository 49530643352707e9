"""Extract the main text of web pages; see :mod:`makeready.llm.html.extraction`."""
