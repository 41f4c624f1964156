"""Jobs that apply change feeds to stored users and credentials, or report their effects."""
