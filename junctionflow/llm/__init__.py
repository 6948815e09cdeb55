"""Text corpus preprocessing for language model training.

Each operator takes DataFrames and returns a DataFrame, and has its own module:

    toxicity         score texts with a recurrent network trained on labelled examples
    quality          filter out texts whose n-gram perplexity is an outlier for their language
    line_dedup       drop lines whose template recurs across documents
    simhash          cluster near-duplicate documents
    mixing           sample from overlapping sources to match target weights
    packing          tokenize documents and pack them into training sequences
    html_extraction  extract the main text from web pages
    warc             write web archives, and read them back as captures
    chat             link tool calls to their results and serialise conversations
    neighbours       find nearest neighbours by maximum inner product

`queries` applies them to a folder of tables. The rest of the library does not depend on this
package.
"""
