"""Main-text extraction from web pages using a graphical model over the DOM tree."""
