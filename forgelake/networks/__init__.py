"""Graph analyses of repositories linked by forks, shared contributors and shared stargazers."""
