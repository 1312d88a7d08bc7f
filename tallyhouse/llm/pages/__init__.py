"""Extract the main content of web pages using a graphical model over the element tree."""
